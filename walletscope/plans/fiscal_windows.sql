WITH names AS (
  SELECT canonical, min(display_name) AS display_name FROM entity_aliases GROUP BY canonical
), prim AS (
  SELECT DISTINCT coalesce(n.display_name, f.canonical) AS entity_name, f.fiscal_year, f.fiscal_year_end
  FROM statement_figures f LEFT JOIN names n ON n.canonical = f.canonical
), fb AS (
  SELECT c.entity_name, c.fiscal_year, c.fiscal_year_end FROM fiscal_calendar c
  WHERE NOT EXISTS (SELECT 1 FROM prim p WHERE p.entity_name = c.entity_name AND p.fiscal_year = c.fiscal_year)
), parsed AS (
  SELECT entity_name, fiscal_year, CAST(try_strptime(fiscal_year_end, '%d %B %Y') AS DATE) AS window_end
  FROM (SELECT * FROM prim UNION ALL SELECT * FROM fb)
)
SELECT DISTINCT entity_name, fiscal_year,
       CAST(window_end - INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE) AS window_start, window_end
FROM parsed WHERE window_end IS NOT NULL
