WITH pairs AS (
    SELECT ip_src, ip_dst, port_dst, list_sort(list(DISTINCT started_at)) AS times
    FROM typed_flows
    WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL AND port_dst IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
),
spaced AS (
    SELECT
        *,
        list_sort([epoch_us(times[i + 1]) - epoch_us(times[i]) FOR i IN range(1, len(times))]) AS gaps
    FROM pairs
    WHERE len(times) >= 10
),
judged AS (
    SELECT *, len([gap FOR gap IN gaps IF abs(gap - median_gap_us) * 10 <= median_gap_us]) AS regular_gaps
    FROM (SELECT *, gaps[(len(gaps) + 1) // 2] AS median_gap_us FROM spaced)
)
SELECT
    ip_src, ip_dst, port_dst,
    len(times) AS contacts, times[1] AS first_contact, times[-1] AS last_contact, median_gap_us, regular_gaps
FROM judged
WHERE regular_gaps * 5 >= len(gaps) * 4
