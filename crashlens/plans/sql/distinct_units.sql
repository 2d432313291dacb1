-- Units with exact duplicate rows removed.
SELECT DISTINCT * FROM units
