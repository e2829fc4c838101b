"""DataFrame-to-DataFrame operators: availability, catalog lookups, plan intake, admission."""
