"""Artist recommendations from play counts."""
