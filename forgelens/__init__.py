"""Import, validate and analyse the public event archive of a code-hosting site with Spark."""
