-- UTF-8 size of each file as lines plus newlines, against the 4,194,304-byte limit.
SELECT file_path, sum(octet_length(encode(line)) + 1)::BIGINT AS n_bytes,
       sum(octet_length(encode(line)) + 1) <= 4194304 AS within_limit
FROM csv_lines GROUP BY file_path
