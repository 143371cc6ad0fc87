-- Distinct trail events with their length.
SELECT DISTINCT uuid, seq, event, node, start, "end", "end" - start AS length_ms FROM audit_events
