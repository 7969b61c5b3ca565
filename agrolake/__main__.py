from agrolake.session import main

main()
