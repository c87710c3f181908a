"""User behaviour analytics: sessions, conversion and retention."""
