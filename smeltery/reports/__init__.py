"""Business reports over silver sales and the star schema."""
