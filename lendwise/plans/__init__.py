"""Multi-step jobs: extract loading, dashboard export, stored report refresh."""
