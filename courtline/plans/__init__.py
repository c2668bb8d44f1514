"""Plans: operators wired into per-folder frames, named queries and the nightly job."""
