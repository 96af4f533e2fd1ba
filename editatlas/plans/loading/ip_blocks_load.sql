-- uses: network_prefixes
WITH bounds AS (
    SELECT *, list_transform(['0', '1'], lambda fill: array_to_string(list_transform(range(32),
        lambda i: lower(hex(('0b' || substr(rpad(prefix, 128, fill), 4 * i + 1, 4))::INT))), '')) b
    FROM network_prefixes
)
SELECT network, family, prefix_len, b[1] AS lo, b[2] AS hi, iso2 FROM bounds
