-- uses: payloads, conformed, derived_requests
SELECT * FROM derived_requests
