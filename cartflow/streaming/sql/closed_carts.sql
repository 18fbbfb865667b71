-- The abandoned carts that a stream has written by the end of each feed.
SELECT * FROM scored_windows WHERE feed <> 'history' AND is_abandoned AND is_closed
