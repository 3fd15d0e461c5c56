WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS digest_bits
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(digest_bits, start, 5))::INTEGER]
         FOR start IN range(1, 160, 5)],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
