-- The triage queue.
SELECT rank() OVER (ORDER BY ifnull(financial_impact, 0), exception_type, primary_id) AS queue_rank,
    exception_id, exception_type, owner_domain, primary_id, primary_type, secondary_id,
    secondary_type, financial_impact, resolution_guidance, batch_id
FROM exc_master
WHERE severity = 'HIGH' AND resolution_status = 'OPEN'
