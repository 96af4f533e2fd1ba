-- The leading bits that each valid network fixes.
-- uses: address_bits
WITH parts AS (
    SELECT network, iso2, bits, if(contains(network, ':'), 6, 4) AS family,
        try_cast(split_part(network, '/', 2) AS INT) AS prefix_len
    FROM ip_blocks JOIN address_bits ON text = split_part(network, '/', 1)
    WHERE regexp_full_match(network, '[^/]*/[0-9]+')
)
SELECT network, family, prefix_len, iso2, left(bits, prefix_len + if(family = 4, 96, 0)) AS prefix
FROM parts WHERE prefix_len <= if(family = 4, 32, 128)
