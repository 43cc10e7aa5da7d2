"""Published tables, versioned and bucketed publishing, the resumable refresh and the bars merge."""
