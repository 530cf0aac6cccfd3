-- uses: build_fact
SELECT
    prescriber_id, specialty,
    count(*) AS total_fills,
    count(*) FILTER (is_opioid) AS opioid_fills,
    opioid_fills / total_fills AS opioid_share,
    median(opioid_share) OVER (PARTITION BY specialty) AS peer_median,
    rank() OVER (PARTITION BY specialty ORDER BY opioid_share DESC) AS peer_rank
FROM build_fact
JOIN (SELECT DISTINCT * FROM prescribers) USING (prescriber_id)
GROUP BY prescriber_id, specialty
