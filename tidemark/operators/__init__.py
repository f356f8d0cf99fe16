"""DataFrame-to-DataFrame operators over change envelopes and flat changes."""
