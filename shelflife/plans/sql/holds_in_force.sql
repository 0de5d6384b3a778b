-- The holds that have been placed and not yet released.
FROM legal_holds
WHERE coalesce(placed_at <= TIMESTAMPTZ '2026-03-18 09:30:00+00', true)
  AND coalesce(released_at > TIMESTAMPTZ '2026-03-18 09:30:00+00', true)
