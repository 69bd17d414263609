from orderstar.llm.cli import main

main()
