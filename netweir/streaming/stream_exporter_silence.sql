SELECT
    peer_ip_src,
    msg_timestamp AS last_heard,
    lead(msg_timestamp) OVER (PARTITION BY peer_ip_src ORDER BY msg_timestamp) AS heard_again,
    epoch_us(coalesce(heard_again, max(msg_timestamp) OVER ())) - epoch_us(msg_timestamp) AS silent_us
FROM (SELECT DISTINCT peer_ip_src, msg_timestamp FROM flow_topic WHERE msg_value IS NOT NULL)
QUALIFY silent_us > 15 * 60 * 1000000
