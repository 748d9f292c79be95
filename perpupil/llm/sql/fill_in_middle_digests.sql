-- Each document cut at two drawn word boundaries, and digests of its rearranged and its original text.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256('42:' || doc_id) AS digest,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           [('0x' || digest[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), pieces AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(units[1 : low], ''), '') AS prefix,
           coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1 : n], ''), '') AS suffix,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM texts
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM pieces
