-- uses: chart_items
SELECT page_id, item_no,
       CASE WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' THEN 'null'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'long'
            WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'double'
            ELSE 'other' END AS view_count_type,
       CASE WHEN view_count_type = 'long' THEN text::BIGINT END AS view_count_long,
       CASE WHEN view_count_type = 'double' THEN text::DOUBLE END AS view_count_double,
       CASE WHEN view_count_type = 'string' THEN text END AS view_count_string
FROM (
    SELECT *, json_type(item, '$.statistics.viewCount') AS kind,
           item ->> '$.statistics.viewCount' AS text
    FROM chart_items
    WHERE json_type(item, '$.statistics') = 'OBJECT')
