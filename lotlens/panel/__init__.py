"""The wide panel: each current record joined with its lot's values from earlier years."""
