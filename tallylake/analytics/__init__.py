"""Business reports beyond daily GMV."""
