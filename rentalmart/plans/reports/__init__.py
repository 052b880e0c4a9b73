"""Data mart reports: rentals and revenue by location, store, film, actor and date."""
