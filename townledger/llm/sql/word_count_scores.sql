-- In DuckDB, given a function crc32 of a text: each document's score by smoothed word counts.
WITH texts AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, count(*) AS n_rows,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM documents
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, text
),
tokens AS (
    SELECT doc_id, held_out, n_rows,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
),
counts AS (SELECT token, sum(n_rows) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0)::DOUBLE + 0.1) / (
           SELECT coalesce(sum(c), 0)::DOUBLE + 0.1 * (count(*) + 1) FROM counts
       ))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
