"""Keep the consolidated master, quality log and yearly trend current as deliveries land."""
