"""DataFrame transforms over bars, pages, statements, listings and rankings."""
