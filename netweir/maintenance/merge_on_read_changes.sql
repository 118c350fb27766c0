SELECT read_stage, $record, flow_day, coalesce(sender.malicious OR receiver.malicious, false) AS flagged
FROM typed_flows
LEFT JOIN host_verdicts sender ON sender.host = ip_src
LEFT JOIN host_verdicts receiver ON receiver.host = ip_dst,
    (VALUES ('merged'), ('compacted')) stages(read_stage)
WHERE flagged OR sender.malicious IS NULL
