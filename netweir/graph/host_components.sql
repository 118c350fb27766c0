WITH RECURSIVE links AS (
    SELECT DISTINCT
        unnest([ip_src, ip_dst]) AS host, unnest([src_number, dst_number]) AS a, unnest([dst_number, src_number]) AS b
    FROM typed_flows
    WHERE src_number IS NOT NULL AND dst_number IS NOT NULL
),
lowest(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.label)
    FROM lowest changed
    JOIN links ON a = changed.node
    JOIN recurring.lowest known ON known.node = b
    WHERE changed.label < known.label
    GROUP BY b
),
names AS (SELECT DISTINCT host, a FROM links)
SELECT own.host, least_one.host AS component, count(*) OVER (PARTITION BY label) AS component_size
FROM lowest
JOIN names own ON own.a = node
JOIN names least_one ON least_one.a = label
