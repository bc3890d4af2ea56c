-- Every object among the items of a readable dimension document.
SELECT *,
       try_cast(regexp_extract(item ->> '$.id', '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
           AS integer_id,
       CASE WHEN json_type(item, '$.snippet.title') = 'VARCHAR'
            THEN item ->> '$.snippet.title' END AS string_title
FROM (
    SELECT object_key, landed_at,
           generate_subscripts(items, 1)::INT - 1 AS item_no, unnest(items) AS item
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.items[*]') AS items
          FROM dimension_docs))
WHERE json_type(item) = 'OBJECT'
