-- DuckDB has no CRC-32, so it is spelled out: a table of 256 remainders, applied byte by byte.
WITH crc AS (
    SELECT list(list_reduce(range(8), lambda r, step: xor(r >> 1, (r & 1) * 3988292384), byte)
        ORDER BY byte) AS remainders
    FROM range(256) AS bytes(byte)
),
summed AS (
    SELECT *, xor(4294967295, list_reduce(
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(resource_json), '..')],
        lambda r, byte: xor(r >> 8, remainders[1 + (xor(r, byte) & 255)]), 4294967295)) AS crc32
    FROM (SELECT *, (SELECT remainders FROM crc) AS remainders FROM landed_objects)
)
SELECT batch_name, resource_type, count(*) AS objects,
    sum(strlen(resource_json))::BIGINT AS text_bytes, sum(crc32)::BIGINT AS checksum,
    max(landed_at) AS last_landed_at
FROM summed GROUP BY ALL
