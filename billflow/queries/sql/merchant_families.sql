-- uses: name_links
WITH RECURSIVE reach(peer_id, other) AS (
    SELECT peer_id, peer_id FROM dim_merchants
    UNION
    SELECT peer_id, b FROM reach JOIN name_links ON a = other
)
SELECT peer_id, min(other) AS family_id, count(*) AS family_size FROM reach GROUP BY peer_id
