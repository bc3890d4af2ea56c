-- uses: responses
-- The pages reached by following tokens from the first page of each run and region.
WITH RECURSIVE links AS (
    SELECT run_id, region_code, page_token, page_id, next_token, len(items) AS n_items
    FROM responses
    WHERE page IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, region_code, page_token ORDER BY fetched_at DESC, page_id DESC) = 1
), walk AS (
    SELECT run_id, region_code, 1 AS page_no, page_id, n_items, 0::BIGINT AS items_before,
           next_token, []::VARCHAR[] AS visited
    FROM links
    WHERE page_token IS NULL
    UNION ALL
    SELECT w.run_id, w.region_code, w.page_no + 1, l.page_id, l.n_items,
           w.items_before + w.n_items, l.next_token, list_append(w.visited, l.page_token)
    FROM walk w
    JOIN links l ON (l.run_id, l.region_code) = (w.run_id, w.region_code)
                AND l.page_token = w.next_token
    WHERE NOT list_contains(w.visited, l.page_token)
)
SELECT run_id, region_code, page_no, page_id, n_items, items_before,
       CASE WHEN page_no < max(page_no) OVER (PARTITION BY run_id, region_code) THEN NULL
            WHEN next_token IS NULL THEN 'complete'
            WHEN list_contains(visited, next_token) THEN 'loop'
            ELSE 'broken' END AS chain_end
FROM walk
