-- uses: responses, chart_items
SELECT line_no, region_code,
       (SELECT count(DISTINCT run_id) FROM responses r WHERE r.region_code = l.region_code)
           AS n_runs,
       (SELECT count(page) FROM responses r WHERE r.region_code = l.region_code) AS n_pages,
       (SELECT count(*) FROM chart_items i
        WHERE i.region_code = l.region_code AND json_type(item, '$.statistics') <> 'NULL')
           AS n_items
FROM (
    SELECT line_no,
           regexp_replace(line_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS region_code
    FROM region_list_lines) l
