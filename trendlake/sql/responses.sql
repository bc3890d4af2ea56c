-- Every response, with its JSON `page` if it is usable, and that page's token and items.
SELECT *,
       CASE WHEN json_type(page, '$.nextPageToken') = 'VARCHAR'
            THEN page ->> '$.nextPageToken' END AS next_token,
       coalesce(json_extract(page, '$.items[*]'), []) AS items
FROM (
    SELECT *, CASE WHEN http_status = 200 AND regexp_matches(body, '^\s*\{')
                   THEN try_cast(body AS JSON) END AS page
    FROM chart_pages)
