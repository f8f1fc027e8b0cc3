"""Ad hoc exploration of loaded data: lookups, previews and sorted listings."""
