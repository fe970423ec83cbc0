"""DuckDB SQL equivalents of the graph jobs."""

CANONICAL_EDGES = """
SELECT src, dst FROM graph_edges WHERE src < dst
UNION
SELECT dst, src FROM graph_edges WHERE dst < src
"""

NODE_DEGREES = """
SELECT src AS node_id, count(DISTINCT dst) FILTER (dst <> src) AS degree
FROM (SELECT src, dst FROM graph_edges UNION ALL SELECT dst, src FROM graph_edges)
WHERE src IS NOT NULL GROUP BY src
"""

COLORING_SCORES = f"""
WITH colors AS (
    SELECT coloring_id, node_id,
           min(list_position(['green', 'red', 'blue', 'yellow'], color)) AS color
    FROM node_colors GROUP BY ALL
)
SELECT c.coloring_id, count(*) FILTER (a.color <> b.color) AS fitness,
       count(*) FILTER (a.color = b.color) AS n_conflicts,
       count(src) FILTER (a.color IS NULL OR b.color IS NULL) AS n_uncolored
FROM (SELECT DISTINCT coloring_id FROM node_colors) c
LEFT JOIN ({CANONICAL_EDGES}) e ON true
LEFT JOIN colors a ON a.coloring_id = c.coloring_id AND a.node_id = e.src
LEFT JOIN colors b ON b.coloring_id = c.coloring_id AND b.node_id = e.dst
GROUP BY c.coloring_id
"""
