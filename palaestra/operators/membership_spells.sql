-- Maximal runs of covered days per member; touching contracts merge.
WITH c AS (
  SELECT member_id, start_date AS s, end_date + 1 AS e FROM contracts WHERE end_date >= start_date
), f AS (
  SELECT *, CASE WHEN s > max(e) OVER (PARTITION BY member_id ORDER BY s, e
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 OR max(e) OVER (PARTITION BY member_id ORDER BY s, e
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
            THEN 1 ELSE 0 END AS new_spell
  FROM c
), g AS (
  SELECT *, sum(new_spell) OVER (PARTITION BY member_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM f
)
SELECT member_id, min(s) AS spell_start, CAST(max(e) - 1 AS DATE) AS spell_end, count(*) AS contracts,
       CAST(max(e) - min(s) AS INTEGER) AS days
FROM g GROUP BY member_id, grp
