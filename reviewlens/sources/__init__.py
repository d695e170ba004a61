"""Reading stores and landed pages, writing tables safely, and the warehouse form."""
