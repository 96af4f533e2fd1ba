-- Every edge of every ring.
-- uses: boundary_rings
SELECT layer, gid, part, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
    least(a[2], b[2]) AS south, greatest(a[2], b[2]) AS north
FROM (
    SELECT layer, gid, part, ring, unnest(positions[:-2]) AS a, unnest(positions[2:]) AS b
    FROM boundary_rings
)
