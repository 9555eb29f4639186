-- uses: payloads, conformed, derived_requests_per_event
SELECT * FROM derived_requests_per_event
