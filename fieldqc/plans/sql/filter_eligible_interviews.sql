-- Consenting interviews from 2 March 2026.
SELECT uuid, record_id, today, consent FROM interviews WHERE consent = 'yes' AND today >= DATE '2026-03-02'
