"""Statistics on racers, venues and payouts, computed from the typed entries."""
