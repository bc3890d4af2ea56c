-- uses: tagged
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT video_id, tag FROM tagged WHERE video_id IS NOT NULL)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 5
