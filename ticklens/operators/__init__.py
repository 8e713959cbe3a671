"""DataFrame-to-DataFrame operators over price series, snapshots and models."""
