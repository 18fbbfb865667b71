-- The abandoned carts of the click history.
SELECT * FROM scored_windows WHERE feed = 'history' AND is_abandoned
