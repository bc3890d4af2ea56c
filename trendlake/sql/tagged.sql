-- uses: history
-- One row per history row and different tag on it.
SELECT *, unnest(list_distinct([
           lower(trim(piece, ' ')) FOR piece IN string_split(tags, '|')
           IF lower(trim(piece, ' ')) NOT IN ('', '[none]')])) AS tag
FROM history
