"""DataFrame-to-DataFrame operators: conforming, identity and deduplication, journeys,
request derivation, ordered sequences, percentiles and graph components."""
