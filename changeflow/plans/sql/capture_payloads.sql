-- prelude: _feed
SELECT frame_id, received_at, payload, heartbeat FROM decided
