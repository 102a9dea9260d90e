"""Reading delivered lines; reading and writing the star tables."""
