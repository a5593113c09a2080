WITH tokens AS (
    -- The empty word stands for a text's end. The fold is the CRC-32 of the id, bit by bit.
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token
    FROM (
        SELECT doc_id,
               xor(4294967295, list_reduce(
                   [4294967295] || flatten(list_transform(string_split(doc_id::VARCHAR, ''),
                       lambda digit: list_transform(range(8), lambda n: (ascii(digit) >> n) & 1))),
                   lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384)
               )) % 7 = 2 AS held_out,
               regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1)
                 / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
