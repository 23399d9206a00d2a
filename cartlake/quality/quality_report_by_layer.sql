SELECT layer, count(*) AS checks_performed, count(*) FILTER (quality_score) AS checks_passed,
    (SELECT count(*) FROM quality_lineage) AS lineage_records
FROM quality_lineage
GROUP BY layer
