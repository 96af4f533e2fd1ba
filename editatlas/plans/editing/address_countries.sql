-- The code of the narrowest network around each address that lies in one.
-- uses: address_bits, network_prefixes
SELECT text AS ip, iso2
FROM address_bits
JOIN (SELECT DISTINCT length(prefix) AS fixed FROM network_prefixes) ON fixed <= 128
JOIN network_prefixes ON prefix = left(bits, fixed)
QUALIFY row_number() OVER (PARTITION BY text ORDER BY fixed DESC, iso2 NULLS LAST) = 1
