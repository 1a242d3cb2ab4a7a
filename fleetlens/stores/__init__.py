"""Tables maintained incrementally across job runs. Updates are idempotent and safe to retry or resume."""
