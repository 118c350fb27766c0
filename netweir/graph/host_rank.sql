WITH RECURSIVE edges AS (SELECT DISTINCT ip_src, ip_dst FROM typed_flows WHERE src_number != dst_number),
hosts AS (
    SELECT
        host,
        count(*) FILTER (incoming) AS in_degree,
        count(*) FILTER (NOT incoming) AS out_degree,
        count(*) OVER () AS n
    FROM (SELECT unnest([ip_src, ip_dst]) AS host, unnest([false, true]) AS incoming FROM edges)
    GROUP BY host
),
ranks AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM hosts
    UNION ALL
    SELECT
        host, in_degree, out_degree, n, iteration + 1,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(sum(score) FILTER (out_degree = 0) OVER (), 0) / n)
    FROM ranks
    LEFT JOIN (
        SELECT ip_dst, sum(score / out_degree) AS inflow FROM edges JOIN ranks ON host = ip_src GROUP BY ip_dst
    ) ON ip_dst = host
    WHERE iteration < 10
)
SELECT host, in_degree, out_degree, score FROM ranks WHERE iteration = 10
