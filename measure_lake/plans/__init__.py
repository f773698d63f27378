"""Job plans: reports, export checks, loads, audits and analytics over measurement rows."""
