-- prelude: _feed
SELECT frame_id, capture_file, payload, reason FROM outcomes WHERE outcome = 'rejected'
