-- The 128 bits of every valid address among the editors and the networks.
WITH texts AS (
    SELECT ip AS text FROM revision_history
    UNION SELECT split_part(network, '/', 1) FROM ip_blocks
), dotted AS (
    SELECT text, if(contains(text, ':'), text, '::ffff:' || text) AS spelled,
        regexp_extract(text, '(^|:)((0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3})$', 2) AS tail
    FROM texts
), octets AS (
    SELECT *, list_transform(string_split(tail, '.'), lambda n: try_cast(n AS INT)) AS o
    FROM dotted WHERE contains(text, ':') OR tail != ''
), hexadecimal AS (
    SELECT text, CASE WHEN tail = '' THEN spelled WHEN list_max(o) <= 255
        THEN left(spelled, -length(tail)) || hex(o[1] * 256 + o[2]) || ':' || hex(o[3] * 256 + o[4])
        END AS spelled
    FROM octets
), halves AS (
    SELECT text, list_transform(
        string_split(spelled, '::'), lambda h: if(h = '', [], string_split(h, ':'))) AS h
    FROM hexadecimal
), expanded AS (
    SELECT text, CASE WHEN len(h) = 1 THEN h[1] WHEN len(h) = 2 AND len(flatten(h)) < 8
        THEN h[1] || list_transform(range(8 - len(flatten(h))), lambda i: '0') || h[2] END AS parts
    FROM halves
)
SELECT text, array_to_string(
    list_transform(parts, lambda g: lpad(bin(try_cast('0x' || g AS INT)), 16, '0')), '') AS bits
FROM expanded
WHERE len(parts) = 8
    AND list_bool_and(list_transform(parts, lambda g: regexp_full_match(g, '[0-9a-fA-F]{1,4}')))
