"""Division declarations, versioned publishing and whole-refresh plans."""
