-- Exceptions per delivered batch.
SELECT batch_id, count(*) AS total_exceptions, count(*) FILTER (severity = 'HIGH') AS high_count,
    count(*) FILTER (severity = 'MEDIUM') AS medium_count,
    ifnull(sum(financial_impact), 0) AS total_impact
FROM exc_master
GROUP BY ALL
