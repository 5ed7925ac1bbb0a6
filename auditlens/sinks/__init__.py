"""Writers: cell rendering, CSV export, text reports and landed tables."""
