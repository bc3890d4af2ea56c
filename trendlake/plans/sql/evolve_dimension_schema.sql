-- uses: document_items
WITH RECURSIVE nodes AS (
    SELECT object_key, landed_at, item_no, NULL::VARCHAR AS field_path, item AS node
    FROM document_items
    UNION ALL
    SELECT object_key, landed_at, item_no, concat_ws('.', field_path, member.key), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT *, CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                   WHEN json_type(node) IN ('ARRAY', 'BOOLEAN') THEN lower(json_type(node))
                   WHEN json_type(node) <> 'DOUBLE' AND try_cast(node AS BIGINT) IS NOT NULL
                       THEN 'long'
                   ELSE 'double' END AS kind
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
)
SELECT field_path,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind = 'double' OR kind = 'long'
                          AND abs(try_cast(node AS HUGEINT)) <= 9007199254740992) THEN 'double'
            ELSE 'string' END AS column_type,
       count(DISTINCT object_key) AS n_docs,
       count(DISTINCT (object_key, item_no)) AS n_values,
       min(landed_at) AS first_landed_at
FROM leaves
GROUP BY field_path
