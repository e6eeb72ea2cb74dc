"""DataFrame building blocks shared by both leagues."""
