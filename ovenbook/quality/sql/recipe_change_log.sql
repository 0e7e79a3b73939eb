WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY pizza_name ORDER BY received_at, file_name, position)::INT AS version_no
  FROM received_lists WHERE pizza_name IS NOT NULL AND ingredients IS NOT NULL
), entries AS (
  SELECT pizza_name, version_no, lower(trim(entry, ' ')) AS ingredient
  FROM (SELECT *, unnest(ingredients) AS entry FROM versions) WHERE trim(entry, ' ') <> ''
  UNION SELECT pizza_name, 0, ingredient FROM recipe
), inherited AS (
  SELECT pizza_name, version_no + 1 AS version_no, ingredient FROM entries
)
SELECT pizza_name, version_no, ingredient, change_kind, file_name
FROM (
  SELECT *, 'added' AS change_kind FROM (FROM entries EXCEPT FROM inherited)
  UNION ALL SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM entries)
) JOIN versions USING (pizza_name, version_no)
