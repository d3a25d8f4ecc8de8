"""KPI cards: one row of bookings, users, installs, spend and ad revenue per app and day."""
