"""Named jobs: views, standings analyses, event analyses and requests."""
