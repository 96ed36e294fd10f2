"""Customer profiles, account linking and entity resolution."""
